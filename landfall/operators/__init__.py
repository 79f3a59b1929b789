"""DataFrame operators shared by the jobs: flattening, high-water marks, bounded broadcasts."""
