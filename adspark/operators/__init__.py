"""DataFrame-to-DataFrame operators of the reports, tags, identities and geo lookups."""
