"""Rate, cost and lapse models. Predictive models are trained on earlier policy terms and evaluated on later ones."""
