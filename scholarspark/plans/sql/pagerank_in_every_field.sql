SELECT fos, author, pagerank FROM field_ranks
