SELECT author, n_triangles FROM author_triangles
