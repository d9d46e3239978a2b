"""DataFrame-to-DataFrame operators of the enrichment job and its reports."""
