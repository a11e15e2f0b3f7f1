SELECT author, pagerank FROM field_ranks WHERE fos = 'Computer Science'
