"""Models trained on Spark. Predictive models use a temporal split: train on past data and evaluate on the rest."""
