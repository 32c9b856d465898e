"""Models trained on sales history that return predictions alongside held-out outcomes."""
