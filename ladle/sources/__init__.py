"""Sources: the warehouse's raw inputs and the paged delivery-service feed."""
