"""Person registry: cohort counts and three storage layouts."""
