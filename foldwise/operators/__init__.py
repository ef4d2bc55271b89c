"""DataFrame -> DataFrame operators of both analyses. Every table carries ``cohort_id``."""
