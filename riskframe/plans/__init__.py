"""End-to-end plans: feature tables, model training and scoring, explanations, jobs over a folder."""
