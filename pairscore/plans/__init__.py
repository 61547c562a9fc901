"""Jobs over a data folder, composed from the operators."""
