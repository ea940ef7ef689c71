"""Plans built from the operators: the three evaluation protocols, reports, experiments, recommendation jobs."""
