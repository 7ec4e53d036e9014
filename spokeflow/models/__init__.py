"""Models fitted by aggregation. Predictive models are evaluated on a holdout set of the most recent days."""
