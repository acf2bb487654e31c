"""Revenue reports by period, market and product."""
