"""Search term summaries and similarity matching for scraped marketplace listings."""
