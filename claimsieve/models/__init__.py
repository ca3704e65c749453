"""Models trained on claims, prescriptions and audit verdicts."""
