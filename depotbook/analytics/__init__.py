"""Sales management analytics built on the same source documents as the reports."""
