"""Tree ensembles and neural nets: fitting, saving and scoring."""
