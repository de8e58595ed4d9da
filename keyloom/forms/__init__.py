"""Jobs over form server submissions, where each form has its own set of questions."""
