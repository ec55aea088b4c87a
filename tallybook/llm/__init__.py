"""Operators for preparing large text collections: quality rules, line and
document de-duplication, source mixing, packing, archives, search, language
identification, classifiers and language-model scores."""
