"""The presentation layer: reports over the star schema."""
