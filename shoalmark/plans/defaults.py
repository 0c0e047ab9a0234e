"""Default parameters for jobs that target a single species or synthesis."""

GENUS = "Pseudocaranx"
SPECIES = "spp"
NAMES = (f"{GENUS} {SPECIES}",)

SYNTHESIS_ID = "21"
