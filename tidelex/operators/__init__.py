"""DataFrame transformations for corpus and vessel data, plus shared operators."""
