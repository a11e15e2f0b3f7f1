SELECT author, label FROM author_labels
