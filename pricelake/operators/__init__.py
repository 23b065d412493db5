"""DataFrame-to-DataFrame operators of the listing cleaning chain and extraction."""
