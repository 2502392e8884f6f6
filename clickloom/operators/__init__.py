"""DataFrame transformations, from log cleaning to model evaluation."""
