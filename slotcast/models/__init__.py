"""Models trained on device segment memberships. They use the same interface as the reports."""
