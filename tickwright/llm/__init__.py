"""Jobs that prepare text for language-model training: scoring, cleaning, selection and sharding of documents and pages."""
