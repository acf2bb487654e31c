"""Models trained on transactions. Predictive models train only on data strictly before a cutoff."""
