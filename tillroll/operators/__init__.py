"""DataFrame-to-DataFrame operators over invoice lines."""
