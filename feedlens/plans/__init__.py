"""Query plans: the analytics questions, data-quality reports and batch jobs."""
