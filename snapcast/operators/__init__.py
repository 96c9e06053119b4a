"""Generic DataFrame operators; the models in ``plans`` are compositions of these."""
