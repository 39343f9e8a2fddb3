"""DataFrame-to-DataFrame operators: marts, browse pages, nested reads, writes."""
