"""Set-based jobs that convert onboarding requests into versioned configs for any number of pipelines."""
