"""Column-level expressions: text cleaning, prices, URLs, titles and markup."""
