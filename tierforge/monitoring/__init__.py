"""Pipeline run monitoring: event and commit roll-ups, the run log, reconciliation and alerts."""
