"""DataFrame-to-DataFrame operators over panels of many series."""
