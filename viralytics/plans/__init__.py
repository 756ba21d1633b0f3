"""Multi-step workflows: model training and comparison, report suites, refreshes, scoring."""
