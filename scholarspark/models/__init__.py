"""Machine learning jobs over the corpus: classification, regression, recommendation and record linkage."""
