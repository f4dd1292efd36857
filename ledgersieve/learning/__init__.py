"""Models trained on investigator verdicts and account behaviour."""
