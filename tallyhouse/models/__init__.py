"""Usage and performance models. Each is fitted on silver rows and returns its scores as a DataFrame."""
