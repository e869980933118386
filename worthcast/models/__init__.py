"""Training, scoring, evaluation and explainability for customer lifetime value models."""
