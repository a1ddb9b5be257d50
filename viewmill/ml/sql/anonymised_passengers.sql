SELECT survived, pclass, sex, age, sibsp, parch, fare, embarked FROM passengers
