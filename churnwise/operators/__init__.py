"""DataFrame operators of the churn domain: cleaning, labels, sessions, features, cohorts, checks."""
