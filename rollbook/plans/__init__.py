"""Multi-step pipelines that checkpoint their results and can resume after any interruption."""
