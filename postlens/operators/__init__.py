"""DataFrame-to-DataFrame operators. They take no paths and hold no fitted state."""
