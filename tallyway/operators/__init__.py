"""DataFrame-to-DataFrame operators. They take no paths and publish no output."""
