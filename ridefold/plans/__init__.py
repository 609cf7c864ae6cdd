"""The pipeline's stages, reports and jobs, composed from generic operators."""
