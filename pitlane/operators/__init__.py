"""DataFrame operators: catalog resolution, chunking, sample filters, profiles and analytics."""
