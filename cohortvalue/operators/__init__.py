"""Path-independent DataFrame transformations. ``cohortvalue.plans`` composes them into jobs."""
