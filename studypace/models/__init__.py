"""Models fitted on Spark for study-hour forecasting, learner segmentation and recommendations."""
