"""DataFrame transformations. They read no sources and keep monetary values exact wherever they may be re-aggregated."""
