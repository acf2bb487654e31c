"""Back-office restatements and voids: current transactions, version history and summary impact."""
