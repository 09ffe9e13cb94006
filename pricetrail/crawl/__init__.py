"""Build marketplace search requests and extract product records from stored pages.

This package makes no HTTP requests. An external crawler fetches the URLs and stores the responses.
"""
