"""Click prediction models trained with MLlib on sparse feature vectors."""
