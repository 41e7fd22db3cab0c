"""DataFrame operators: versions and duplicates, reshaping, unions, merges, generators and checks."""
