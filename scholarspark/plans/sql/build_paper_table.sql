SELECT source, id, title, authors, fos, keywords, lang, n_citation, publisher, venue, year, page_span
FROM records
