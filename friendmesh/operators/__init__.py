"""DataFrame-to-DataFrame operators over parsed adjacency and profile rows."""
