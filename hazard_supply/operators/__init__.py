"""DataFrame operators: validation, normalisation, exposure, scoring, history."""
