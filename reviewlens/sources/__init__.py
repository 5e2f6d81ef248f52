"""Reading and writing: review files, CSV splits, versioned tables and model artifacts."""
