"""Power creep and complexity creep: trends in card strength and rules text length over time."""
