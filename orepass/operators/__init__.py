"""DataFrame operators of the enrichment and its reports."""
