"""Model explainability: exact feature attributions, attribution summaries and local linear surrogates."""
