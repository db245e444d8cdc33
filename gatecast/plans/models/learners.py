"""Registry of supported attendance model types."""

from gatecast.plans.models.forest import Forest, ForestTrees
from gatecast.plans.models.ridge import Ridge, RidgeWeights

Learner = Forest | Ridge
Regressor = ForestTrees | RidgeWeights
LEARNERS = {learner_cls.name: learner_cls for learner_cls in (Forest, Ridge)}
