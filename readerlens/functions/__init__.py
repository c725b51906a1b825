from readerlens.functions.columns import (dot, isbn10_valid, location_part, numeric_key,
                                          seeded_hash, seeded_uniform, strict_int, trunc_round9)

__all__ = ["dot", "isbn10_valid", "location_part", "numeric_key", "seeded_hash",
           "seeded_uniform", "strict_int", "trunc_round9"]
