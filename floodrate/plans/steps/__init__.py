"""Individual steps of the main jobs, run in isolation to trace a result back to the rule that produced it."""
