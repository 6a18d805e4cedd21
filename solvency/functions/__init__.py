"""Column expressions: key and date parsing, safe arithmetic, ratios,
accounting identities, default points and the normal distribution."""
