"""Pick ticket processing, from export files to warehouse acceptance."""
