"""Jobs that turn a crawl or document collection into language-model training data.

Nothing else in the library imports this package.
"""
